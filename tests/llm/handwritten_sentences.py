"""Handwritten sentences, independent of the detector's training data. <<...>> marks PII spans.

All names, numbers, addresses and dates are synthetic.
"""

SENTENCES = """\
Reach me: <<07911 123456>>
Her number is <<020 7946 0958>>, but she rarely picks up before ten.
Date of Birth\\n<<03/14/87>>
If the gate is locked, ring Priya on <<0161 496 0204>> and she will come down.
Text him at <<646-555-0187>> when the train leaves Newark.
The landlord left a note: call <<(312) 555-0144>> about the boiler.
Mum's new mobile is <<07700 900461>>.
For a lift from the airport my cell is <<503 555 0119>>.
Tel. <<030 23125 870>>, Sprechzeiten nach Vereinbarung.
Meine Handynummer lautet <<0171 3920044>>.
Vous pouvez me joindre au <<06 39 98 12 47>> après dix-huit heures.
Mi móvil es el <<612 04 58 91>>, llámame cuando llegues.
Lost dog, answers to Biscuit, please phone <<0491 570 156>>.
Emergency contact (sister): <<617.555.0162>>
She scribbled <<415-555-0178>> on a napkin and left.
WhatsApp <<98765 43210>> for the spare key.
Daytime telephone\\n<<01632 960 983>>
You can get hold of Tomas on <<(02) 5550 4321>> most evenings.
Fax the signed form to <<202-555-0113>> by Friday.
His phone number was <<2125550199>> until he moved.
I was born on <<2 June 1979>> above a bakery.
The patient, born <<11/23/1956>>, reports chest pain.
DOB <<1990-07-04>>; no known allergies.
Ines was born in Porto on <<17 October 2001>>.
Our daughter's birthday is <<April 9, 2015>>.
Herr Lind, geboren am <<05.12.1948>> in Kassel, beantragt Wohngeld.
Mme Roux, née le <<21/08/1965>>, demeure à Nantes.
Fecha de nacimiento: <<30-01-1992>>
Applicant's birth date: <<Sept. 3, 1984>>
Geburtsdatum <<1.4.1972>>, Familienstand ledig.
Her SSN, <<512-44-7093>>, was printed on the envelope.
Payroll still has <<301-58-2264>> on file for him.
My social security number is <<447219086>>.
Passport no. <<533401872>> was reported stolen in Lisbon.
National Insurance number: <<JG 10 37 59 A>>
El titular, con DNI <<48291736K>>, firma el contrato.
Steuer-ID: <<86 095 742 719>>
Taxpayer number <<268 31 9054>> appears twice in the return.
Please wire the deposit to <<GB29 NWBK 6016 1331 9268 19>>.
Die Miete geht auf <<DE44500105175407324931>>.
Refunds go to IBAN <<NL91 ABNA 0417 1643 00>> within ten days.
Mon compte : <<FR14 2004 1010 0505 0001 3M02 606>>
He read out his card, <<4012.8888.8888.1881>>, in the middle of the café.
Visa number <<4539 1488 0343 6460>> was declined twice.
Charge it to my credit card <<5105105105105107>> please.
Questions go to <<maria.lopez (at) postbox (dot) net>> as usual.
Drop me a line, <<kwame at lanternmail dot com>>, if you want the slides.
The author can be reached as <<t.berg[at]uni-nord.de>>.
Mail <<josé@correo.es>> with your size.
Spammers keep finding <<lee @ quietinbox.org>> anyway.
Her laptop connected from <<2001:db8:85a3::8a2e:370:7334>> at midnight.
Last login: <<2a02:8109:b6c0:1f4:91ab:3c2:77de:10f>>
Ask for Dana at <<1-808-555-0126>>, extension four.
My brother's number, <<0113 496 0871>>, goes straight to voicemail.
Ruf mich unter <<089/99998123>> an.
Home: <<(905) 555-0151>>
He gave his date of birth as <<8/2/63>>.
Call me on <<555-0138>> tonight.
Her mobile in Osaka is <<090-5550-1234>>.
Numéro de sécurité sociale : <<2 69 05 49 588 157 80>>
By spring, social media reached 123456789 users.
Statisticians revised the birth rate on 2020-03-14.
The call option expired worthless on 06/17/2022.
Mobile subscriptions passed 850000000 across the region.
Each cell divides until the dish holds about 12000000 of them.
The security patch shipped on 12 January 2021.
The bank lent 250 000 000 euros to the port authority.
Credit growth slowed to 4.5 in 2011, 3.9 in 2012 and 2.2 in 2013.
The video has 1047382910 views.
Your parcel's tracking code is 940551189922.
Invoice 2024-001873 is thirty days overdue.
The paperback is ISBN 978-1-4028-9462-6.
Upgrade to version 10.15.7 before installing.
Light covers 299 792 458 metres every second.
The treaty was signed on 28 June 1919.
The meeting moved to 11/05/2024 because of the strike.
Die Stadt hat 3 645 000 Einwohner.
Le musée a accueilli 7 800 000 visiteurs en 2022.
El puente costó 412.000.000 de euros.
The file is 734003200 bytes long.
The log line begins with the timestamp 1700000000.
We stayed at home. Nobody knocked.
She works at example.com as a designer.
Look at figure.png for the layout.
Doors open at 19:30:00 sharp.
The lottery numbers were 04 11 23 35 42 49.
Scores ran 98 87 91 76 88 over the five rounds.
The war lasted from 1939-1945.
Mail it to Springfield, IL 62704-1234.
The summit lies at 27.9881 86.9250 on the map.
Patent 7654321 covers the hinge.
Order 112-555-0190 shipped in two boxes.
The serial number is 448120973.
The next prime is 1000000007.
Pi begins 3.14159265 and never repeats.
The phone sold 14000000 units in its first year.
The phone was released on 9/20/2019.
A star was born, the critics wrote. The film opened on 5 October 2018.
The birth of the republic is celebrated since 14.07.1880.
The card game earned $120000000 last year.
Passport offices processed 7300000 applications.
Social spending rose to 183000000 pounds.
The commit is 4f9a1c2 and the build is 20240117.
Flight 2291 leaves gate 14 at 06:45.
The equation has the roots 1234567 and 7654321.
Error code 0x80070005 means access was denied.
Install lodash@4.17.21 and try again.
Apples were 3 @ 1.25 each.
The census of 2010-04-01 counted 308745538 people.
Revenue was 1.234.567 in the first quarter.
See pages 1021-1034 of the second volume.
The warranty ends on March 31, 2027.
Der Vertrag endet am 31.12.2026.
La réunion est reportée au 15/09/2023.
My high score is 48211900 points.
Her thesis was accepted on 7 May 2009.
The reference number for the tender is 2023/004512.
Nobody answered the call. The company lost 2500000 dollars that day.
The telephone was patented on March 7, 1876.
Use std::vector::at for checked access.
""".splitlines()
